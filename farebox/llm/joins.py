"""Helpers for joins where both sides scale with the corpus.

On a small corpus, Spark would choose a broadcast join. These helpers force a shuffle join at any size, so a trial
run on a sample has the same query plan as the full run, and a proportional cost.
"""

from functools import partial

from pyspark.sql import DataFrame

from farebox.operators import salting

salted_join = partial(salting.salted_join, hint="merge")
salted_lookup = partial(salting.salted_lookup, hint="merge")


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark ``df`` as the build side of a shuffle hash join, which avoids sorting the much wider text rows."""
    return df.hint("shuffle_hash")
