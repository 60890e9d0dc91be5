"""Readers and writers: the order log, its text export, held-out scores and the score file."""

from buyagain.sources.tables import (
    read_export_rows,
    read_orders,
    read_table,
    table_path,
    write_scores,
    write_table,
)

__all__ = ["read_export_rows", "read_orders", "read_table", "table_path", "write_scores", "write_table"]
