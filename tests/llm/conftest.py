"""Fixtures for synthetic document DataFrames and the public tokeniser vocabularies."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from touchline.llm.piece_model import PieceModel
from touchline.operators.frames import create_local_df


@pytest.fixture
def frame_of(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a three-partition DataFrame from rows, with a default schema of (doc_id, text)."""
    return lambda rows, schema="doc_id BIGINT, text STRING": create_local_df(
        spark, rows, schema
    ).repartition(3)


@pytest.fixture(scope="session")
def piece_model(spark) -> PieceModel:
    return PieceModel.read(spark)
