"""Test settings parsing and validation. All hosts, users and passwords here are fictitious."""

import re
from dataclasses import replace
from pathlib import Path

import pytest

from measurelake.model import TOPIC_FIELDS
from measurelake.settings import (
    BronzeSettings,
    CuratedSettings,
    ObjectStoreSettings,
    Settings,
    SettingsError,
    SourceSettings,
)

EXAMPLE_CONFIG_PATHS = sorted((Path(__file__).parents[1] / "config").glob("*.toml"))
COMPLETE_SETTINGS = Settings(
    SourceSettings("broker:9092"),
    BronzeSettings("b", "b-log"),
    CuratedSettings("c", checkpoint="c-log"),
)


def test_single_error_lists_all_missing_settings():
    with pytest.raises(SettingsError) as exc_info:
        Settings(curated=CuratedSettings(database_url="postgresql://host/air")).check()
    missing = re.findall(r"missing (\w+\.\w+)", str(exc_info.value))
    assert sorted(missing) == [
        "bronze.checkpoint",
        "bronze.path",
        "curated.checkpoint",
        "curated.password",
        "curated.user",
        "source.kafka_servers",
    ]


@pytest.mark.parametrize(
    "change, complaint",
    [
        (dict(source=SourceSettings("broker:9092", folder="f")), "more than one"),
        (
            dict(source=SourceSettings(folder="f", max_messages_per_batch=5)),
            "read by segments",
        ),
        (
            dict(
                source=SourceSettings(
                    "b", user="u", password="p", client={"sasl.mechanism": "X"}
                )
            ),
            "SCRAM",
        ),
        (dict(source=SourceSettings(table="t")), "'earliest' or an offset"),
        (
            dict(curated=CuratedSettings("c", "sqlite:x", checkpoint="c-log")),
            "both path and database_url",
        ),
        (dict(bronze=BronzeSettings("b", "c-log")), "checkpoint of its own"),
    ],
)
def test_rejects_conflicting_settings(change, complaint):
    COMPLETE_SETTINGS.check()
    with pytest.raises(SettingsError, match=complaint):
        replace(COMPLETE_SETTINGS, **change).check()


@pytest.mark.parametrize("example", EXAMPLE_CONFIG_PATHS, ids=lambda path: path.name)
def test_example_configs_are_valid(example):
    text = example.read_text(encoding="utf-8")
    Settings.from_toml(
        text, environment={n: "x" for n in re.findall(r"\{(\w+)\}", text)}
    ).check()


def test_overrides_and_secrets():
    text = '[curated]\npassword = "${SECRET}"\ntable = "a"\n[bronze]\npartition_by = []'
    settings = Settings.from_toml(
        text, 'curated.table = "b"', environment={"SECRET": "hush"}
    )
    assert (settings.curated.password, settings.curated.table) == ("hush", "b")
    assert settings.bronze.partition_by == []
    assert "hush" not in repr(settings)


def test_values_are_coerced_to_declared_types():
    text = """
        source = {start_at = 7, fail_on_data_loss = "${STRICT}", min_partitions = "${N}"}
        bronze = {partition_by = "${COLUMNS}", commit_seconds = "${N}"}
    """
    settings = Settings.from_toml(
        text, environment=dict(STRICT="False", N="3", COLUMNS="a, b")
    )
    assert settings.source == SourceSettings(
        start_at="7", fail_on_data_loss=False, min_partitions=3
    )
    assert settings.bronze == BronzeSettings(partition_by=["a", "b"], commit_seconds=3)


@pytest.mark.parametrize(
    "text",
    [
        "[other]",
        "bronze.size=1",
        "x=1",
        "=",
        'bronze.path="${P}"',
        'state.partitions="few"',
    ],
)
def test_rejects_invalid_config(text):
    with pytest.raises(SettingsError):
        Settings.from_toml(text, environment={})


def test_object_store_credentials_require_both_keys():
    assert ObjectStoreSettings(access_key="a", secret_key="s").spark_conf() == {}
    partial_conf, full_conf = (
        ObjectStoreSettings("https://host", "eu", "a", key).spark_conf()
        for key in ("", "s")
    )
    assert partial_conf["spark.hadoop.fs.s3a.endpoint.region"] == "eu"
    assert sorted(
        full_conf[name] for name in full_conf.keys() - partial_conf.keys()
    ) == ["a", "s"]
