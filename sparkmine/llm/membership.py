"""The bitmap of a table's keys, for the corpus operators."""

from sparkmine.operators.membership import CELLS, mark_possible

__all__ = ["CELLS", "mark_possible"]
