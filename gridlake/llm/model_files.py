"""Save and load fitted models on shared storage, so that later runs can reuse them without refitting.

A model consists of a few arrays whose size is independent of the corpus. They are written as one
small Parquet table to any new folder that Spark can access. Existing folders are never overwritten.
"""

from io import BytesIO

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from gridlake.llm.language import LanguageModel
from gridlake.llm.multi_index import Codebooks, MultiIndex
from gridlake.llm.quality import FourierFeatures, QualityModel


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    _save(spark, folder, **vars(model))


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    arrays = _load(spark, folder)
    return LanguageModel(arrays.pop("languages").tolist(), **arrays)


def save_quality_model(spark: SparkSession, model: QualityModel, folder: str) -> None:
    fitted_params = {
        "weights": model.weights,
        "raw_scores": model.raw_scores,
        "chances": model.chances,
    }
    _save(spark, folder, **vars(model.features), **fitted_params)


def load_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    arrays = _load(spark, folder)
    return QualityModel(
        FourierFeatures(
            arrays.pop("mean"), arrays.pop("frequencies"), arrays.pop("phases")
        ),
        **arrays,
    )


def save_index(spark: SparkSession, index: MultiIndex, folder: str) -> None:
    """Save an index. The executors write the entries first, so the presence of `model` marks a complete save."""
    index.entries.write.parquet(f"{folder}/entries")
    settings = {
        "block_rows": index.block_rows,
        "visits": index.visits,
        "measured_recall": index.measured_recall,
    }
    _save(
        spark,
        f"{folder}/model",
        **vars(index.codebooks),
        cell_sizes=index.cell_sizes,
        **settings,
    )


def load_index(spark: SparkSession, folder: str) -> MultiIndex:
    arrays = _load(spark, f"{folder}/model")
    codebooks = Codebooks(arrays.pop("left"), arrays.pop("right"))
    cell_sizes = arrays.pop("cell_sizes")
    settings = {name: value.item() for name, value in arrays.items()}
    return MultiIndex(
        codebooks, spark.read.parquet(f"{folder}/entries"), cell_sizes, **settings
    )


def _save(spark: SparkSession, folder: str, **arrays: ArrayLike) -> None:
    table = pa.table(
        {
            "name": list(arrays),
            "content": [_serialize_array(values) for values in arrays.values()],
        }
    )
    spark.createDataFrame(table).write.parquet(folder)


def _load(spark: SparkSession, folder: str) -> dict[str, np.ndarray]:
    return {
        row.name: np.load(BytesIO(row.content))
        for row in spark.read.parquet(folder).collect()
    }


def _serialize_array(values: ArrayLike) -> bytes:
    buffer = BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()
