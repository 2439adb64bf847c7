import pytest

from shelfprice.sources.task_files import open_folder


def test_bulk_writes_are_staged_outside_the_target_listing(tmp_path):
    (tmp_path / "earlier").write_bytes(b"stays")
    with open_folder(tmp_path.as_uri()).for_many_files() as folder:
        with folder.create("whole") as stream:
            stream.write(b"all")
            assert [path.name for path in tmp_path.iterdir() if path.is_file()] == [
                "earlier"
            ]
        with pytest.raises(ConnectionError), folder.create("half"):
            raise ConnectionError
    remaining_files = {path.name: path.read_bytes() for path in tmp_path.iterdir()}
    assert remaining_files == {"earlier": b"stays", "whole": b"all"}
