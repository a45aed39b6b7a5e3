"""Split rows into training, test and prediction sets."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, lit, pmod, when

TRAIN, TEST, PREDICT = "train", "test", "predict"

_HOLDOUT_MODULUS = 5


def split(is_labelled: Column, entity_id: Column | str) -> Column:
    """Return ``predict`` if unlabelled, else ``test`` for ids divisible by five, else ``train``."""
    is_held_out = pmod(entity_id, lit(_HOLDOUT_MODULUS)) == 0
    return when(~is_labelled, PREDICT).when(is_held_out, TEST).otherwise(TRAIN)


def in_split(name: str) -> Column:
    return col("split") == name


def fraction_true(condition: Column) -> Column:
    """Aggregate to the fraction of rows where the condition is true, ignoring nulls."""
    return avg(condition.cast("int"))
