"""Storage-agnostic DataFrame transformations.

Operators that evaluate a model take *scored* rows: ``student_id``, a non-null ``risk`` and, where
outcomes are needed, ``dropout`` (1 or 0). Their ``by`` columns are the grouping keys, such as the
model name. Null keys form their own group, and group sizes may be heavily skewed.
"""
