"""Tables derived from a source table and refreshed incrementally from its new files."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from wardbook.storage.table import APPEND, Table

_SOURCE_VERSION_PREFIX = "as-of-"


class DerivedTable(Table, ABC):
    """Base class for derived tables. Each write is tagged with the source version it reflects.

    ``additive_kinds`` lists the kinds of source write that can be applied incrementally.
    """

    additive_kinds: tuple[str, ...] = (APPEND,)

    @abstractmethod
    def summarise(self, source_df: DataFrame) -> DataFrame:
        """Aggregate source rows into rows of this table."""

    @abstractmethod
    def absorb(self, increment_df: DataFrame, tag: str) -> None:
        """Apply a summary of new source rows in a single write with the given tag."""

    def refresh(self, source: Table) -> None:
        """Fully recompute the table. Readers see the old version until the new one is committed."""
        version = source.version()
        self.create().overwrite(
            self.summarise(source.read(version)), f"{_SOURCE_VERSION_PREFIX}{version}"
        )

    def catch_up(self, source: Table) -> DataFrame | None:
        """Apply the source rows written since the last call and return their summary.

        Only new files are read, and no write is applied twice. If the table has never been
        refreshed, or source rows have since been rewritten, run a full refresh and return None.
        """
        last_write = self.last_write()
        if last_write is None or not last_write.tag.startswith(_SOURCE_VERSION_PREFIX):
            return self.refresh(source)
        applied_version = int(last_write.tag.removeprefix(_SOURCE_VERSION_PREFIX))
        pending_writes = [
            write for write in source.writes() if write.version > applied_version
        ]
        if any(write.kind not in self.additive_kinds for write in pending_writes):
            return self.refresh(source)
        increment_df = self.summarise(source.read_writes(pending_writes))
        if pending_writes:
            self.absorb(
                increment_df, f"{_SOURCE_VERSION_PREFIX}{pending_writes[-1].version}"
            )
        return increment_df
