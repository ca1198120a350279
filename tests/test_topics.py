"""Every job that reads a topic passes the broker's options to the reader."""

import inspect

import pytest
from changelake.streaming import jobs


class Reader:
    """Stands in for a stream reader and notes what it is asked for."""

    def format(self, name):
        self.name = name
        return self

    def options(self, **options):
        self.given = options
        return self

    def load(self):
        return self


class Session:
    readStream = Reader()


@pytest.mark.parametrize("start", [jobs.start_dedup, jobs.start_change_counts, jobs.start_avro_daily_counts,
                                   jobs.start_avro_ingest])
def test_jobs_read_from_a_broker(monkeypatch, start):
    class Asked(Exception):
        pass

    def read(*args, fmt, options, **kw):
        raise Asked(fmt, options)

    monkeypatch.setattr(inspect.getmodule(start), "read_topics", read)
    needed = [p for p in inspect.signature(start).parameters.values() if p.default is p.empty]
    with pytest.raises(Asked) as asked:
        start(*[None] * len(needed), fmt="kafka", options={"subscribe": "a"})
    assert asked.value.args == ("kafka", {"subscribe": "a"})
