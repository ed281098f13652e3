from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import create_df, values
from trackledger.plans.maintenance import compact
from trackledger.sources.exports import read_table
from trackledger.sources.scratch import Scratch
from trackledger.tables import Table

SONGS = Table(
    "music",
    "songs",
    {"song_sk": "bigint", "title": "string", "disc": "int"},
    required=("song_sk",),
    limits={"title": 3},
    partition_by="disc",
    surrogate_key="song_sk",
)
NOTES = Table("other", "notes", {"text": "string"})


def songs(spark, *rows):
    return create_df(spark, SONGS, [dict(zip(SONGS.columns, row)) for row in rows])


def local(location):
    return Path(location.removeprefix("file:"))


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_directory(spark):
    with Scratch(spark) as outer:
        checkpoint_dir = local(
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        with Scratch(spark) as inner:
            assert values(inner.keep(spark.range(2))) == [(0,), (1,)]
        assert local(inner.location).parent == checkpoint_dir
        assert not inner.exists() and outer.exists()


def test_scratch_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Scratch(cluster_session)
