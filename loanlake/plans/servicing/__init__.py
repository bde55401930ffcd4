"""Delinquency analytics over the payment-status tracker."""
