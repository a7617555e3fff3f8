import subprocess
import sys
from pathlib import Path

import greentally

# The memory settings persist for the life of the process, so test them in a subprocess.
WORKER_SCRIPT = """
import gc, resource
import pandas, pyspark.worker
from greentally.llm.memory import reuse_memory

def new_pages():
    before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    reuse_memory()
    arrays = [bytearray(b"x") * 2**21 for _ in range(16)]
    return resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before

print(new_pages(), new_pages(), len(gc.get_objects()), gc.get_freeze_count())
"""


def test_worker_reuses_memory_pages_and_excludes_libraries_from_gc():
    root = Path(greentally.__file__).parents[1]
    output = subprocess.check_output(
        [sys.executable, "-c", WORKER_SCRIPT], cwd=root, timeout=120
    )
    first_faults, second_faults, gc_tracked, gc_frozen = map(int, output.split())
    assert second_faults < first_faults / 10 and gc_tracked < gc_frozen / 10
