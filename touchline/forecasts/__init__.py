"""Models trained on earlier seasons and evaluated on the latest season.

Each model returns its predictions with ``_error`` and ``_baseline_error`` columns, which are null where the
actual value is not yet known.
"""
