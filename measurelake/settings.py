"""Ingest job settings, defined in code or loaded from a TOML file."""

import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from operator import attrgetter
from string import Template

from measurelake.operators.dedup import DEFAULT_WATERMARK_MINUTES

BRONZE_PARTITIONS = ("event_date", "country")
ANY_SOURCE = "source.kafka_servers or source.folder or source.table"


class SettingsError(ValueError):
    """Raised when job settings are missing, invalid or conflicting."""


@dataclass(frozen=True)
class SourceSettings:
    """The source topic: on ``kafka_servers``, in a segment ``folder``, or in a Parquet ``table``.

    ``client`` holds Kafka client properties, such as ``security.protocol``.

    Increment ``epoch`` when the topic has been deleted and recreated. The streaming job then
    reads the new topic from the earliest offset, with new checkpoints, into the same two tables.

    ``max_bytes_per_batch`` limits the micro-batch size of order-independent streams over a
    ``table``. ``disorder_minutes`` is the out-of-order tolerance: how far a message's arrival time
    may precede that of a message in an earlier micro-batch.
    """

    kafka_servers: str = ""
    folder: str = ""
    table: str = ""
    topic: str = "measurements.raw"
    start_at: str = "latest"
    epoch: int = 1
    fail_on_data_loss: bool = False
    max_messages_per_batch: int | None = None
    max_bytes_per_batch: int | None = None
    disorder_minutes: int = 24 * 60
    min_partitions: int | None = None
    user: str = ""
    password: str = field(default="", repr=False)
    client: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def login_kind(self) -> str | None:
        """The SASL mechanism prefix, if the JAAS config is to be built from user and password."""
        if self.client.get("sasl.jaas.config") or not (self.user and self.password):
            return None
        return (self.client.get("sasl.mechanism") or "PLAIN").partition("-")[0]

    def conflicts(self) -> list[str]:
        source_count = sum(map(bool, (self.kafka_servers, self.folder, self.table)))
        conflicts = {
            "source has more than one of kafka_servers, folder and table": source_count
            > 1,
            "a folder is read by segments, so it takes no source.max_messages_per_batch": (
                self.max_messages_per_batch and self.folder
            ),
            "source.table needs source.start_at to be 'earliest' or an offset": (
                self.table and self.start_at == "latest"
            ),
            "source.user and source.password need a PLAIN or SCRAM sasl.mechanism": (
                self.login_kind not in (None, "PLAIN", "SCRAM")
            ),
        }
        return [message for message, applies in conflicts.items() if applies]


@dataclass(frozen=True)
class BronzeSettings:
    """The append-only bronze sink. Set ``commit_seconds`` to 0 to commit as fast as possible."""

    path: str = ""
    checkpoint: str = ""
    partition_by: Sequence[str] = BRONZE_PARTITIONS
    commit_seconds: int = 60


@dataclass(frozen=True)
class CuratedSettings:
    """The keyed curated sink: Parquet at ``path``, or a database ``table`` at ``database_url``.

    If ``max_lead_minutes`` is set, the streaming job excludes readings whose event time exceeds
    their arrival time by more than that, so they can't advance the watermark past normal readings.
    """

    path: str = ""
    database_url: str = field(default="", repr=False)
    user: str = ""
    password: str = field(default="", repr=False)
    table: str = "measurements_curated"
    rows_per_transaction: int = 5_000
    connections: int = 8
    checkpoint: str = ""
    watermark_minutes: int = DEFAULT_WATERMARK_MINUTES
    max_lead_minutes: int | None = None

    @property
    def is_sqlite(self) -> bool:
        return self.database_url.removeprefix("jdbc:").startswith("sqlite:")


@dataclass(frozen=True)
class StateSettings:
    """Streaming state store settings. The checkpoint pins both values on the first run.

    ``partitions`` defaults to the session's shuffle partitions. With ``on_disk``, state is stored
    in RocksDB and may be far larger than executor memory.
    """

    partitions: int | None = None
    on_disk: bool = True


@dataclass(frozen=True)
class ObjectStoreSettings:
    """An S3-compatible object store for ``s3a://`` paths."""

    endpoint: str = ""
    region: str = "auto"
    access_key: str = ""
    secret_key: str = field(default="", repr=False)

    def spark_conf(self) -> dict[str, str]:
        """Return the S3A config required at session creation, or an empty dict if no endpoint."""
        if not self.endpoint:
            return {}
        has_credentials = bool(self.access_key and self.secret_key)
        s3a_conf = {
            "endpoint": self.endpoint,
            "endpoint.region": self.region,
            "path.style.access": "true",
            "connection.ssl.enabled": "true",
            "access.key": has_credentials and self.access_key,
            "secret.key": has_credentials and self.secret_key,
        }
        return {
            f"spark.hadoop.fs.s3a.{name}": value
            for name, value in s3a_conf.items()
            if value
        }


@dataclass(frozen=True)
class Settings:
    source: SourceSettings = field(default_factory=SourceSettings)
    bronze: BronzeSettings = field(default_factory=BronzeSettings)
    curated: CuratedSettings = field(default_factory=CuratedSettings)
    state: StateSettings = field(default_factory=StateSettings)
    object_store: ObjectStoreSettings = field(default_factory=ObjectStoreSettings)

    @classmethod
    def from_toml(
        cls, *texts: str, environment: Mapping[str, str] = os.environ
    ) -> "Settings":
        """Parse one TOML section per field. Later documents override earlier ones key by key.

        ``${NAME}`` in a value expands to an environment variable, which keeps secrets out of files.
        """
        config: dict[str, dict] = {}
        missing_vars: set[str] = set()
        section_types = {
            section.name: section.default_factory for section in fields(cls)
        }
        try:
            for text in texts:
                for name, values in tomllib.loads(text).items():
                    config[name] = config.get(name, {}) | values
            config = _expand_env_vars(config, environment, missing_vars)
            if not missing_vars:
                return cls(
                    **{
                        name: _parse_section(section_types[name], config[name])
                        for name in config
                    }
                )
        except (KeyError, TypeError, ValueError) as error:
            raise SettingsError(f"unknown or unreadable setting: {error}") from error
        raise SettingsError(
            f"environment variables not set: {', '.join(sorted(missing_vars))}"
        )

    def of_epoch(self) -> "Settings":
        """Return this epoch's streaming settings. Old offsets are invalid in a recreated topic."""
        if self.source.epoch == 1:
            return self
        sinks = {
            name: replace(
                sink, checkpoint=f"{sink.checkpoint}/epoch-{self.source.epoch}"
            )
            for name, sink in dict(bronze=self.bronze, curated=self.curated).items()
        }
        return replace(self, source=replace(self.source, start_at="earliest"), **sinks)

    def require(self, *names: str) -> None:
        """Validate the named settings, raising one error for all missing or conflicting values."""
        conflicts = self.source.conflicts() if ANY_SOURCE in names else []
        if errors := self._missing(names) + conflicts:
            raise SettingsError("; ".join(errors))

    def check(self, streaming: bool = True) -> None:
        """Validate ingest job settings, raising one error for all missing or conflicting values."""
        source = self.source
        bronze = self.bronze
        curated = self.curated
        required = [ANY_SOURCE, "bronze.path", "curated.path or curated.database_url"]
        if streaming:
            required += ["bronze.checkpoint", "curated.checkpoint"]
        if curated.database_url and not curated.is_sqlite:
            required += ["curated.user", "curated.password"]
        conflicts = {
            "curated has both path and database_url": curated.path
            and curated.database_url,
            "a batch load needs source.start_at to be 'earliest' or an offset": (
                source.start_at == "latest" and not streaming
            ),
            "each sink needs a checkpoint of its own": (
                bronze.checkpoint and bronze.checkpoint == curated.checkpoint
            ),
        }
        errors = self._missing(required) + source.conflicts()
        errors += [message for message, applies in conflicts.items() if applies]
        if errors:
            raise SettingsError("; ".join(errors))

    def _missing(self, names: Sequence[str]) -> list[str]:
        def is_configured(alternatives: str) -> bool:
            return any(attrgetter(name)(self) for name in alternatives.split(" or "))

        return [f"missing {name}" for name in names if not is_configured(name)]


def _parse_section(section_type: type, values: Mapping[str, object]):
    """Build a section, coercing values to their declared types, as env vars are always strings."""
    field_types = {setting.name: setting.type for setting in fields(section_type)}
    return section_type(
        **{
            name: _coerce_value(value, field_types[name])
            for name, value in values.items()
        }
    )


def _coerce_value(value, target_type):
    if target_type is bool:
        return {"true": True, "false": False}[str(value).lower()]
    if target_type in (int, int | None):
        return int(value)
    if target_type == Sequence[str] and isinstance(value, str):
        return value.replace(",", " ").split()
    return str(value) if target_type is str else value


def _expand_env_vars(value, environment: Mapping[str, str], missing_vars: set[str]):
    if isinstance(value, dict):
        return {
            name: _expand_env_vars(item, environment, missing_vars)
            for name, item in value.items()
        }
    if isinstance(value, str):
        template = Template(value)
        missing_vars.update(
            name for name in template.get_identifiers() if name not in environment
        )
        return template.safe_substitute(environment)
    return value
