import pytest

from blotter.sources.topic import read_capture_stream
from tests.support.records import write_message_file


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that runs messages through a job as one micro-batch and returns the job's current output."""

    def run_micro_batch(job, *messages):
        write_message_file(tmp_path / "inbox", messages)
        job.catch_up(read_capture_stream(spark, str(tmp_path / "inbox")))
        return job.read()

    return run_micro_batch
