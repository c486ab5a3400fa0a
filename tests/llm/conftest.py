"""Tokenizer and document fixtures for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from barsmith import settings
from barsmith.llm.piece_model import PieceModel
from barsmith.llm.queries import PIECE_MODEL, get_tokenizer_path
from tests.building import configured
from tests.comparing import collect_rows
from tests.llm.corpus import Document


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def stored_documents(small_dir: str) -> list[Document]:
    return collect_rows(
        pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    )


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel.load(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="session")
def piece_library(piece_model: PieceModel) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=piece_model.proto)


@pytest.fixture
def nothing_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins to force the shuffle joins and salting used at scale."""
    no_broadcast_conf = {
        settings.MAX_BROADCAST_ROWS: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, {**no_broadcast_conf, settings.MIN_SLICE_ROWS: "8"}):
        yield
