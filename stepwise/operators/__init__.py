"""Blocking and resampling, moment aggregations, ordered folds (serial and
affine-map), whole-table trainers and event-time lateness."""
