"""Small helpers shared by the corpus operators: stored intermediates and row keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.streaming.snapshots import remove
from meterflow.workspace import work_dir

#: The tables that :func:`stored` has written in the present :func:`scratch_tables` block.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later jobs read the files instead of computing the rows again, also after an
    executor is lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Gives a function that removes all tables stored in this block but the last one.

    A job of several steps calls it whenever it has stored the result of a step, so that it
    never holds more than two results and the intermediates of one step on disk.
    """
    written: list[str] = []
    token = _written.set(written)

    def keep_last() -> None:
        while len(written) > 1:
            remove(spark, written.pop(0))

    try:
        yield keep_last
    finally:
        _written.reset(token)


def carried(df: DataFrame) -> list[Column]:
    """All columns of ``df`` under names that no helper column has.

    Operators that return the columns they were given carry them like this, so a column
    may have any name; :func:`given` turns the names back.
    """
    return [F.col(_quoted(name)).alias(f"given {name}") for name in df.columns]


def given(columns: Sequence[str]) -> list[Column]:
    """The carried ``columns`` under their own names."""
    return [F.col(_quoted(f"given {name}")).alias(name) for name in columns]


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def row_key(*columns: str) -> Column:
    """A never-null key of a row: its first column and a hash of all ``columns``.

    Rows equal in ``columns`` share the key, so a repeated row is treated like its
    copy; rows that only share an identifier are told apart.
    """
    return F.struct(F.coalesce(F.col(columns[0]), F.lit(-1)).alias("id"), F.xxhash64(*columns).alias("hash"))


def id_share(id_column: str, folds: int) -> Column:
    """The fold 0..folds-1 of a row: the CRC-32 of its identifier as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def whole_groups(batches: Iterable[pd.DataFrame], keys: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Cut a sorted stream of batches so that no group of ``keys`` spans two of them.

    Holds one batch and the group that is still open, never the whole partition.
    """
    keys = list(keys)
    open_group: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        first_of_last = len(last) - int(last.sum())
        if open_group and first_of_last == 0 and (open_group[-1][keys].iloc[-1] == batch[keys].iloc[-1]).all():
            open_group.append(batch)
            continue
        closed = [*open_group, batch.iloc[:first_of_last]]
        closed = [part for part in closed if not part.empty]
        if closed:
            yield pd.concat(closed, ignore_index=True)
        open_group = [batch.iloc[first_of_last:]]
    if open_group:
        yield pd.concat(open_group, ignore_index=True)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it.

    Inside a higher-order function an expression would otherwise be computed again for
    every element.
    """
    return F.transform(F.array(value), use)[0]
