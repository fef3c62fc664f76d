"""Column -> Column helpers. All are native Spark expressions except the
Unicode normalisation in :mod:`webloom.functions.text`, which Spark lacks."""
