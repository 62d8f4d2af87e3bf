import pytest

from flowline import filesystem


def test_listing_preserves_special_characters_and_is_empty_for_missing_dirs(
    spark, tmp_path
):
    names = sorted(["a b", "day=2025-01-01", "ü, %20", "_SUCCESS"])
    for name in names:
        (tmp_path / name).mkdir()
    assert filesystem.list_names(spark, str(tmp_path)) == names
    assert filesystem.glob_paths(spark, f"{tmp_path}/a*") == [f"file:{tmp_path}/a b"]
    for directory in (tmp_path / "a b", tmp_path / "missing"):
        assert filesystem.list_names(spark, str(directory)) == []
        assert filesystem.glob_paths(spark, f"{directory}/*/_SUCCESS") == []


def test_large_listing_avoids_per_entry_py4j_calls(spark, tmp_path, monkeypatch):
    for i in range(500):
        (tmp_path / str(i)).mkdir()
    client = spark.sparkContext._gateway._gateway_client
    calls, original_send = [], client.send_command

    def send_command_spy(command, *args, **kwargs):
        calls.append(command.startswith("c\n"))
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", send_command_spy)
    assert len(filesystem.list_names(spark, str(tmp_path))) == 500
    assert len(filesystem.glob_paths(spark, f"{tmp_path}/*")) == 500
    assert 0 < sum(calls) < 50


def test_move_files_uses_target_names_and_rejects_existing_dir(spark, tmp_path):
    names = ["a b.csv", "ü + %20", "~2F"]
    target_dir = tmp_path / "new" / "inbox"
    sources = {name: str(tmp_path / f"part-{i}") for i, name in enumerate(names)}
    for name, source in sources.items():
        filesystem.write_text(spark, source, name)
    filesystem.move_files_to_directory(spark, sources, str(target_dir))
    (tmp_path / "late").write_text("late")
    with pytest.raises(FileExistsError):
        filesystem.move_files_to_directory(
            spark, {names[0]: str(tmp_path / "late")}, str(target_dir)
        )
    assert filesystem.list_names(spark, str(target_dir)) == sorted(names)
    assert [
        filesystem.read_text(spark, f"{target_dir}/{name}") for name in names
    ] == names
