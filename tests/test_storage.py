from pathlib import Path
from types import SimpleNamespace

import pytest

from smogcast.sources.storage import Location, materialize, shared_folder


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_temporary_location_cleanup_preserves_sibling_files(spark, workspace):
    folder = Location(spark, workspace)
    (folder / "kept").write_text("ünï")
    with folder.temporary("kept") as temp_dir:
        (temp_dir / "inner").write_text()
    assert [path.name for path in Path(workspace).glob("kept*")] == ["kept"]
    assert (folder / "kept").read_text() == "ünï"
