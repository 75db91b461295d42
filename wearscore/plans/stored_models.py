"""Scores by pre-trained models kept as files, next to the configured model.

A model file is small, so it travels with the tasks, each of which opens it once. Spark
builds the windows; the file only turns a batch of them into scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import onnxruntime
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearscore.config import ModelConfig
from wearscore.plans.scoring import daily_of_configs, score_history
from wearscore.sources.tables import Tables
from wearscore.streaming.state import new_state_dir

TRIAL = "config_id int, user_id string, day date, fas double, stored_fas float"


def open_model(content: bytes) -> onnxruntime.InferenceSession:
    """The model in a file; one thread, since Spark runs many tasks beside each other."""
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    options.log_severity_level = 4
    return onnxruntime.InferenceSession(content, options, providers=["CPUExecutionProvider"])


def run_model(model: onnxruntime.InferenceSession, windows: np.ndarray) -> np.ndarray:
    """One score per row of ``windows``."""
    (scores,) = model.run(None, {model.get_inputs()[0].name: windows.astype(np.float32)})
    return scores.reshape(len(windows)).astype(np.float32)


def fits(content: bytes | None, width: int) -> bool:
    """Whether a file holds a model that turns ``width`` inputs into one score."""
    try:
        run_model(open_model(content), np.zeros((2, width)))
    except Exception:  # The runtime has no common class for the ways in which a file can be wrong.
        return False
    return True


def scorer(content: bytes, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that replaces the last column, ``vector``, by the stored model's score."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = open_model(content)
        for batch in batches:
            windows = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            scores = run_model(model, windows) if len(batch) else np.empty(0, np.float32)
            yield pa.record_batch([*batch.columns[:-1], pa.array(scores)], names=[*batch.schema.names[:-1], "stored_fas"])

    return score


def trial_stored_models(tables: Tables, configs: list[ModelConfig]) -> DataFrame:
    """Everyone's whole score history by the configured and by the stored model of each configuration.

    Configurations without a file, or whose file holds no fitting model, give no rows.
    """
    files = {r["config_id"]: r["content"] for r in tables.model_files.select("config_id", "content").collect()}
    usable = [c for c in configs if fits(files.get(c.config_id), c.window_size * c.n_features)]
    if not usable:
        return tables.spark.createDataFrame([], TRIAL)
    parts = []
    for c, daily in zip(usable, daily_of_configs(tables, usable, new_state_dir(tables.spark, "trial-models"))):
        accepted = score_history(daily, c).filter("status = 'ok'").select(
            F.lit(c.config_id).cast("int").alias("config_id"), "user_id", "day", "fas", "vector")
        parts.append(accepted.mapInArrow(scorer(files[c.config_id], c.window_size * c.n_features), TRIAL))
    return reduce(DataFrame.unionByName, parts)
