"""A stream of the times at which to poll, with offsets that a checkpoint keeps."""

import datetime as dt

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition


def _seconds(text: str) -> int:
    return int(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc).timestamp())


class _Span(InputPartition):
    def __init__(self, first: int, stop: int):
        self.first = first
        self.stop = stop


class _PollTimeReader(DataSourceStreamReader):
    """Offsets count the polls since the start."""

    def __init__(self, options: dict):
        self.start = _seconds(options["start"])
        self.end = _seconds(options["end"]) if "end" in options else None
        self.every = int(options.get("every_s", "3600"))

    def initialOffset(self) -> dict:
        return {"polls": 0}

    def latestOffset(self) -> dict:
        now = int(dt.datetime.now(dt.timezone.utc).timestamp())
        last = now if self.end is None else min(now, self.end)
        return {"polls": max(0, (last - self.start) // self.every + 1)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [_Span(start["polls"], end["polls"])]

    def read(self, partition: _Span):
        for poll in range(partition.first, partition.stop):
            yield (dt.datetime.fromtimestamp(self.start + poll * self.every, dt.timezone.utc),)


class PollTimes(DataSource):
    """``readStream.format("poll_times")``, from option ``start`` (UTC) to ``end`` or for ever, every ``every_s`` seconds."""

    @classmethod
    def name(cls) -> str:
        return "poll_times"

    def schema(self) -> str:
        return "polled_at timestamp"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _PollTimeReader(self.options)
