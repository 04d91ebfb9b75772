"""A merge-on-read Parquet table that supports upserts, for clusters that have no table format with ``MERGE``.

Each revision (a micro-batch or a numbered load) writes only its own rows, and readers merge the rows by key.
Files are never rewritten in place, so a failure at any point leaves the previous revision intact. Each table
supports a single writer at a time.
"""

import logging
import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewatch import storage
from aislewatch.operators.changelog import latest_per_key
from aislewatch.schemas import column_names

logger = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

# Every 8th revision compacts the previous 7, every 64th the previous 63, and so on. Both the number of directories
# to read and the write amplification grow logarithmically with the number of revisions.
COMPACTION_INTERVAL = 8

_COMMIT_MARKER_PATTERN = re.compile(r"_committed_(\d+)-(\d+)")


def keep_latest_revision(*keys: str) -> Transform:
    """Return the merge function for plain upserts, which keeps each key's row with the highest revision."""
    return partial(latest_per_key, keys=keys, sequence="revision")


def _first_compacted_revision(revision: int) -> int:
    """Return the earliest revision included in this revision's directory."""
    num_revisions = 1
    while (revision + 1) % (num_revisions * COMPACTION_INTERVAL) == 0:
        num_revisions *= COMPACTION_INTERVAL
    return revision + 1 - num_revisions


class KeyedTable:
    """A table whose rows are merged to one per key by ``combine``, which also receives the ``revision`` column.

    A table that is only ever fully overwritten needs no merge function. Files are sorted by ``sort_by``, so
    predicate pushdown on those columns can skip most of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Transform = lambda df: df,
        sort_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._columns = column_names(schema)
        self._combine = combine
        self._sort_by = sort_by
        self._own = storage.CreatedPaths(spark)

    def last_revision(self) -> int:
        """Return the latest committed revision, or -1 if there is none."""
        return max(self._commits(), default=-1)

    def has_taken(self, load_id: int) -> bool:
        """Return whether a load is already committed, in which case the caller should skip it."""
        is_committed = load_id <= self.last_revision()
        if is_committed:
            logger.warning(
                "%s has taken load %d before, so it is left as it is",
                self._path,
                load_id,
            )
        return is_committed

    def read(
        self, revision: int | None = None, narrow: Transform | None = None
    ) -> DataFrame:
        """Read the table as of a revision (default: latest). ``narrow`` filters keys before rows are merged."""
        commits = self._commits()
        data_dirs = self._folders(
            commits, 0, max(commits, default=-1) if revision is None else revision
        )
        if not data_dirs:
            return storage.create_empty_df(self._spark, self._schema)
        df = narrow(self._scan(data_dirs)) if narrow else self._scan(data_dirs)
        return (self._combine(df) if len(data_dirs) > 1 else df).select(self._columns)

    def upsert(self, df: DataFrame, revision: int) -> None:
        """Upsert ``df`` (at most one row per key) as the next revision. Retrying the latest revision is a no-op."""
        if not self._is_due(revision):
            return
        df = df.select(self._columns)
        first_rev = _first_compacted_revision(revision)
        if first_rev < revision:
            existing_df = self._scan(
                self._folders(self._commits(), first_rev, revision - 1)
            )
            df = self._combine(
                existing_df.unionByName(df.withColumn("revision", F.lit(revision)))
            )
        self._commit(df, first_rev, revision)

    def replace(self, df: DataFrame, revision: int) -> None:
        """Overwrite the table with ``df`` as the next revision. Retrying the latest revision is a no-op."""
        if self._is_due(revision):
            self._commit(df, 0, revision)

    def _is_due(self, revision: int) -> bool:
        last_rev = self.last_revision()
        if revision < 0 or revision not in (last_rev, last_rev + 1):
            raise ValueError(
                f"{self._path} is at revision {last_rev} and cannot take revision {revision}. "
                "A table must stay with the checkpoint of the job that writes it."
            )
        return revision > last_rev

    def _commit(self, df: DataFrame, first_rev: int, last_rev: int) -> None:
        data_dir, marker_path = self._paths(first_rev, last_rev)
        self._own.claim(data_dir)
        self._own.claim(marker_path)
        df = df.select(*self._columns, F.lit(last_rev).cast("long").alias("revision"))
        (
            df.sortWithinPartitions(*self._sort_by) if self._sort_by else df
        ).write.parquet(data_dir, mode="overwrite")
        storage.touch(self._spark, marker_path)
        self._drop_superseded(last_rev)

    def _drop_superseded(self, revision: int) -> None:
        """Delete superseded commits written by this run. The previous revision stays readable for retries."""
        commits = self._commits()
        retained_dirs = {
            *self._folders(commits, 0, revision),
            *self._folders(commits, 0, revision - 1),
        }
        for last_rev, first_rev in commits.items():
            data_dir, marker_path = self._paths(first_rev, last_rev)
            if data_dir not in retained_dirs:
                self._own.remove(marker_path)
                self._own.remove(data_dir)

    def _commits(self) -> dict[int, int]:
        """Map each committed revision to the earliest revision included in its directory."""
        matches = filter(
            None,
            map(
                _COMMIT_MARKER_PATTERN.fullmatch,
                storage.list_names(self._spark, self._path),
            ),
        )
        return {int(match[2]): int(match[1]) for match in matches}

    def _folders(
        self, commits: dict[int, int], first_rev: int, last_rev: int
    ) -> list[str]:
        """Return the directories that cover revisions ``first_rev`` through ``last_rev``."""
        data_dirs = []
        while last_rev >= first_rev:
            if last_rev not in commits:
                raise ValueError(f"{self._path} does not hold revision {last_rev}")
            data_dirs.append(self._paths(commits[last_rev], last_rev)[0])
            last_rev = commits[last_rev] - 1
        return data_dirs

    def _paths(self, first_rev: int, last_rev: int) -> tuple[str, str]:
        return (
            f"{self._path}/revisions_{first_rev}-{last_rev}",
            f"{self._path}/_committed_{first_rev}-{last_rev}",
        )

    def _scan(self, data_dirs: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(f"{self._schema}, revision bigint").parquet(
            *data_dirs
        )
