"""Fault injection for simulating a job crash between warehouse writes."""

from itertools import count

from railtally.sources.warehouse import Warehouse


def interrupt_after_writes(warehouse: Warehouse, num_writes: int) -> Warehouse:
    """Return a copy of `warehouse` that raises `InterruptedError` after `num_writes` writes.

    Only `replace_groups` and `append_missing` calls count as writes.
    """
    write_counter = count(1)

    def maybe_interrupt() -> None:
        if next(write_counter) == num_writes:
            raise InterruptedError("stopped for the test")

    class InterruptingWarehouse(Warehouse):
        def replace_groups(self, table, scope, df):
            super().replace_groups(table, scope, df)
            maybe_interrupt()

        def append_missing(self, table, df, key):
            super().append_missing(table, df, key)
            maybe_interrupt()

    return InterruptingWarehouse(warehouse.spark, warehouse.namespace, warehouse.root)
