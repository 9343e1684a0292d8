"""Share large read-only arrays across tasks by memory-mapping one copy per machine instead of one per worker."""

import pickle
import uuid
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tallyhouse.sources.folders import TemporaryFolder
from tallyhouse.sources.scratch import get_checkpoint_dir

# Arrays below this size are serialised inline with the task.
MIN_FILE_BYTES = 1 << 12


@dataclass(frozen=True)
class Mapped:
    """A pickled object with its large arrays in `files`, which Spark ships to all executors, including new ones."""

    pickled: bytes
    files: tuple[str, ...]

    @classmethod
    def send(cls, spark: SparkSession, value: Any) -> "Mapped":
        temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
        files = []

        def buffer_callback(buffer: pickle.PickleBuffer) -> bool:
            if len(buffer.raw()) < MIN_FILE_BYTES:
                return True
            files.append(f"array-{uuid.uuid4().hex}")
            temp_dir.create(files[-1], bytes(buffer.raw()))
            spark.sparkContext.addFile(temp_dir.path(files[-1]))
            return False

        return cls(
            pickle.dumps(value, protocol=5, buffer_callback=buffer_callback),
            tuple(files),
        )

    @property
    def value(self) -> Any:
        return _load_mapped(self)


@lru_cache(maxsize=1)
def _load_mapped(mapped: Mapped) -> Any:
    buffers = [
        pa.memory_map(SparkFiles.get(name)).read_buffer() for name in mapped.files
    ]
    return pickle.loads(mapped.pickled, buffers=buffers)
