"""Small learned models that impute missing values not covered by a migration rule."""
