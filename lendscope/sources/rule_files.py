"""Rule configuration files: JSON or YAML documents whose keys are the fields of ``Rules``."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, fields
from typing import Any

from pyspark.sql import SparkSession

from lendscope.rules import Rules
from lendscope.session import create_small_dataframe
from lendscope.sources.files import create_overwrite_writer

logger = logging.getLogger(__name__)


def load_rules(spark: SparkSession, path: str) -> Rules:
    """Load rules from any file system that Spark can access. Omitted settings keep their defaults."""
    documents = spark.read.text(path, wholetext=True).take(2)
    if len(documents) != 1:
        raise ValueError(f"Expected exactly one rules document at {path}")
    is_yaml = path.rstrip("/").lower().endswith((".yml", ".yaml"))
    settings = (
        _parse_yaml(documents[0].value) if is_yaml else json.loads(documents[0].value)
    )
    known_keys = {field.name for field in fields(Rules)}
    if unknown_keys := sorted(settings.keys() - known_keys):
        logger.warning(
            "Ignoring settings in %s that are not rules: %s",
            path,
            ", ".join(unknown_keys),
        )
    return Rules(
        **{name: value for name, value in settings.items() if name in known_keys}
    )


def save_rules(spark: SparkSession, rules: Rules, path: str) -> None:
    """Save rules as JSON readable by ``load_rules``, overwriting previous output."""
    rules_df = create_small_dataframe(
        spark, [(json.dumps(asdict(rules), indent=2),)], "value string"
    )
    create_overwrite_writer(rules_df, path).text(path)


def _parse_yaml(text: str) -> dict[str, Any]:
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "Reading YAML needs the PyYAML package; JSON rules work without it"
        ) from error
    return yaml.safe_load(text) or {}
