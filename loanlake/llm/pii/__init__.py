"""PII detection and redaction using only Spark SQL expressions.

``candidates`` extracts candidate spans and their features, ``boosting`` trains the span classifier
on the annotated ``examples``, and ``redaction`` applies the pipeline to a corpus in a single scan.
"""
