"""Fault-injecting target for recovery tests."""

from stayflow import Target


class FailingTarget(Target):
    """Target that writes the given table's data files but fails before publishing them."""

    def __init__(self, base_target: Target, table: str) -> None:
        super().__init__(base_target.spark, base_target.root)
        self.table = table

    def _publish(self, table, *args, **kwargs) -> None:
        if table == self.table:
            raise OSError("outage made up for the test")
        super()._publish(table, *args, **kwargs)
