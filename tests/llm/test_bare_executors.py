"""Test the vector operators on executors that have the dependencies installed, but not this package."""

import os
import subprocess
import sys
from pathlib import Path

import turnout

# Only the driver has the package on sys.path. Its Python workers start in an empty directory.
SCRIPT = """
import importlib.util, sys
sys.path.insert(0, sys.argv[1])
import pyarrow as pa
from turnout.llm import jobs
from turnout.session import build_session

def look_for_package(_batches):
    yield pa.record_batch({"found": [importlib.util.find_spec("turnout") is not None]})

spark = build_session("local[2]", {"spark.sql.shuffle.partitions": "2", "spark.ui.showConsoleProgress": "false"})
assert not spark.range(1).mapInArrow(look_for_package, "found boolean").first().found
for job in (jobs.near_duplicate_embeddings, jobs.hard_negatives, jobs.compressed_vectors):
    assert job(spark, sys.argv[2]).collect()
"""


def test_vector_jobs_run_without_package_on_executors(sample_dir, tmp_path):
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        str(Path(turnout.__file__).parents[1]),
        sample_dir,
    ]
    subprocess.run(
        command,
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        check=True,
        timeout=600,
    )
