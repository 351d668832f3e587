"""Run a corpus pipeline with checkpoints, so an interrupted run loses only its current stage.

Each stage writes a Parquet table under a unique name, which is recorded in ``progress.json`` once
the write completes. Existing tables are never overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tremorlake import files
from tremorlake.llm import corpus
from tremorlake.scratch import materialize_to, short_lived

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StageResult:
    """A completed stage's name, output row count and ``table`` within the output folder."""

    name: str
    rows: int
    table: str


class StagedRun:
    """A resumable run over the corpus in ``source``, checkpointed to the ``output`` folder.

    The corpus must not change between attempts, and attempts must not run concurrently.
    """

    def __init__(self, spark: SparkSession, source: str, output: str) -> None:
        self.spark = spark
        self.source = source.rstrip("/")
        self.output = output.rstrip("/")
        self._progress_path = f"{self.output}/progress.json"

    def finished(self) -> list[StageResult]:
        """Return the completed stages in order. Raise if ``output`` belongs to another corpus."""
        text = files.read_text(self.spark, self._progress_path)
        if text is None:
            return []
        progress = json.loads(text)
        if progress["source"] != self.source:
            raise FileExistsError(
                f"{self.output} holds the results for {progress['source']}"
            )
        return [StageResult(**entry) for entry in progress["stages"]]

    def read(self, result: StageResult) -> DataFrame:
        """Read the output table of a completed stage."""
        return self.spark.read.parquet(f"{self.output}/{result.table}")

    def run(self, stages: Sequence[tuple[str, Stage]]) -> DataFrame:
        """Run each stage on the output of the previous one and return the final output.

        Leading stages that have already completed under the same names are skipped.
        """
        completed = []
        for result, (name, _) in zip(self.finished(), stages):
            if result.name != name:
                break
            log.info("%s has finished before, with %d rows", name, result.rows)
            completed.append(result)

        docs = (
            self.read(completed[-1])
            if completed
            else corpus.documents(self.spark, self.source)
        )
        for name, stage in stages[len(completed) :]:
            table = files.ManagedFolder(self.spark, self.output, name)
            with short_lived():
                checkpoint = materialize_to(
                    stage(self.spark, docs, self.source), table.path
                )
            completed.append(StageResult(name, checkpoint.rows, table.name))
            progress = {"source": self.source, "stages": list(map(asdict, completed))}
            files.write_text(
                self.spark, self._progress_path, json.dumps(progress, indent=2)
            )
            log.info("%s left %d rows", name, checkpoint.rows)
            docs = checkpoint.frame
        return docs
