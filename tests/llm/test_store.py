import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from clinicflow.llm.store import Temporary, write_store, written


def test_temporary_removes_its_own_folders_only(spark):
    steps = Temporary()
    kept, gone = written(spark.range(5), "kept"), written(spark.range(5), "gone", steps)
    folder = os.path.dirname(gone.inputFiles()[0].removeprefix("file://"))
    assert os.path.isdir(folder)
    steps.remove()
    assert not os.path.exists(folder) and kept.count() == 5


def test_lists_are_read_without_mapping_their_file(spark):
    rows = spark.range(50).select(F.col("id").alias("key"), F.expr("cast(repeat('ab', int(id % 4)) as binary)").alias("x"))
    store = write_store(rows, lists={"x": "u1"})
    assert [v.tobytes() for v in store.lists(np.array([3, 0, 49]), "x")] == [b"ababab", b"", b"ab"]

    def look(batches):
        for batch in batches:
            found = store.lists(batch["id"].to_numpy(), "x")
            with open("/proc/self/maps") as maps:
                mapped = {line.split(".")[-1].strip() for line in maps if "/store-" in line}
            yield pa.RecordBatch.from_pydict({"n": [sum(map(len, found))], "mapped": [",".join(sorted(mapped))]})

    found = spark.range(50).mapInArrow(look, "n long, mapped string").collect()
    assert sum(r.n for r in found) == sum(2 * (i % 4) for i in range(50))
    assert {r.mapped for r in found} <= {"key,x_end,x_size", "key", "x_end,x_size"}
