"""Feed delivery checks, environment reconciliation and report release controls."""
