"""Text corpus preprocessing for language model training.

The rest of cohortwatch does not depend on this subpackage. ``queries`` applies each operator to
its table in a warehouse directory.

Reporting operators read only the specified columns and return the document id with their results.
Filtering operators pass all input columns through unchanged. Extra input columns therefore never
cause name collisions, and empty input produces empty output.
"""
