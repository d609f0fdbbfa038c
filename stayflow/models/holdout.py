"""Deterministic train/test split by record ID, so each row gets the same role in every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

TEST_SPLIT_MODULUS = 5


def data_role(id_col: str, has_label: Column, unlabelled_role: str) -> Column:
    """Assign ``test`` or ``train`` to labelled rows and ``unlabelled_role`` to the rest."""
    labelled_role = when(col(id_col) % TEST_SPLIT_MODULUS == 0, "test").otherwise(
        "train"
    )
    return when(has_label, labelled_role).otherwise(unlabelled_role).alias("data_role")


def is_train() -> Column:
    """Return a predicate that matches rows in the training set."""
    return col("data_role") == "train"
