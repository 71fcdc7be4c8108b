"""DataFrame transformations used to build the jobs.

Most operate on a *series frame*: one row per series, with its key columns and its values in the
array ``y``, oldest first. For dated series, ``first_week`` is the date of the first value. ``z`` is
``y`` differenced ``d`` times. Series length is bounded by the date range regardless of the number of
input reports, so the frame scales by row count and downstream steps run without a shuffle.
"""
