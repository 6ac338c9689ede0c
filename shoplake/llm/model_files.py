"""Save and load a trained model's arrays as a Parquet table for reuse across corpora."""

from io import BytesIO

import numpy as np
import pyarrow as pa

from shoplake.sources.files import Folder


def save_arrays(folder: Folder, **arrays: np.ndarray) -> None:
    """Write each array as one row in ``.npy`` format. Fails if the folder already exists."""

    def serialise(array: np.ndarray) -> bytes:
        np.save(buffer := BytesIO(), array, allow_pickle=False)
        return buffer.getvalue()

    table = pa.table(
        {"name": list(arrays), "data": list(map(serialise, arrays.values()))}
    )
    folder.spark.createDataFrame(table).write.parquet(folder.path)


def load_arrays(folder: Folder) -> dict[str, np.ndarray]:
    """Load arrays written by ``save_arrays``. Pickle is disabled to prevent code execution."""
    rows = folder.spark.read.parquet(folder.path).select("name", "data").collect()
    return {name: np.load(BytesIO(data), allow_pickle=False) for name, data in rows}
