"""Configuration for a data lake in an S3-compatible object store."""

import os
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from landfall.runtime.reporting import MASK, register_secrets, log, require_settings

MIB = 1024 * 1024
_MIN_PART_SIZE = 5 * MIB


@dataclass(frozen=True)
class ObjectStore:
    """An object store with a custom endpoint, accessed with static credentials through ``s3a://bucket/...`` paths.

    Spark needs the ``spark-hadoop-cloud`` package, and the bucket must exist. TLS is enabled unless the endpoint
    starts with ``http://``.

    :param bucket: scope the settings to one bucket, so that other S3 paths are unaffected.
    """

    endpoint: str
    access_key: str = field(repr=False)
    secret_key: str = field(repr=False)
    bucket: str | None = None
    part_bytes: int = 100 * MIB
    attempts: int = 5
    connect_timeout_ms: int = 5_000
    socket_timeout_ms: int = 10_000

    def __post_init__(self):
        require_settings(
            endpoint=self.endpoint,
            access_key=self.access_key,
            secret_key=self.secret_key,
        )
        if self.part_bytes < _MIN_PART_SIZE:
            raise ValueError("the parts of a multipart upload are at least 5 MiB")
        register_secrets(self.access_key, self.secret_key)

    @classmethod
    def with_keys_from_environment(
        cls, endpoint: str, bucket: str | None = None
    ) -> "ObjectStore":
        return cls(
            endpoint,
            os.environ.get("AWS_ACCESS_KEY_ID"),
            os.environ.get("AWS_SECRET_ACCESS_KEY"),
            bucket,
        )

    def hadoop_settings(self) -> dict[str, str]:
        """Return the S3A connector settings for the endpoint, credentials, retries, timeouts and uploads."""
        settings = {
            "endpoint": self.endpoint,
            "path.style.access": "true",
            "connection.ssl.enabled": (
                "false" if self.endpoint.startswith("http://") else "true"
            ),
            "aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "attempts.maximum": self.attempts,
            "connection.establish.timeout": self.connect_timeout_ms,
            "connection.timeout": self.socket_timeout_ms,
            "fast.upload.buffer": "bytebuffer",
            "multipart.size": self.part_bytes,
            "multipart.threshold": self.part_bytes,
        }
        prefix = f"fs.s3a.bucket.{self.bucket}" if self.bucket else "fs.s3a"
        return {f"{prefix}.{key}": str(value) for key, value in settings.items()}

    def loggable_settings(self) -> dict[str, str]:
        return {
            key: MASK if key.endswith(".key") else value
            for key, value in self.hadoop_settings().items()
        }

    def session_settings(self) -> dict[str, str]:
        """Return the settings as ``spark.hadoop.*`` properties for building a new session."""
        return {
            f"spark.hadoop.{key}": value
            for key, value in self.hadoop_settings().items()
        }

    def connect(self, spark: SparkSession) -> None:
        """Apply the settings to a running session. Call this before the session first accesses the bucket."""
        log.info("object store settings: %s", self.loggable_settings())
        for key, value in self.hadoop_settings().items():
            spark.conf.set(key, value)
