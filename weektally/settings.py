"""Load export job settings from a TOML file.

Top-level keys map to the fields of ``ExportJob``. The optional ``[warehouse]`` and ``[receiver]``
tables set additional fields of ``Warehouse`` and ``HttpReceiver``. ``${NAME}`` expands to an
environment variable, which keeps passwords out of the file. In ``[receiver]``, ``header_files``
maps each header with an expiring value to a file that is read at upload time.
"""

import os
import re
import tomllib
from dataclasses import fields
from pathlib import Path
from typing import Any

from weektally.export.job import ExportJob
from weektally.model import DEFAULT_TIMEOUT_SECONDS
from weektally.sinks.receivers import HeaderFiles, HttpReceiver, SignedIn
from weektally.sources.jdbc import Warehouse

Settings = dict[str, Any]


def load_settings(path: str | None = None, **overrides: Any) -> Settings:
    """Load settings from ``path``, if given, and apply any ``overrides`` that are not ``None``."""
    file_settings = (
        tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
    )
    valid_keys = {"warehouse", "receiver", *(field.name for field in fields(ExportJob))}
    if unknown_keys := sorted(file_settings.keys() - valid_keys):
        raise ValueError(f"There is no setting called {unknown_keys[0]}.")
    explicit_overrides = {
        key: value for key, value in overrides.items() if value is not None
    }
    settings = (
        {"timeout_seconds": DEFAULT_TIMEOUT_SECONDS}
        | _expand_env_vars(file_settings)
        | explicit_overrides
    )
    # The timeout is a string when it comes from an environment variable.
    timeout = str(settings["timeout_seconds"]).strip()
    if not timeout.isdecimal():
        raise ValueError(
            "The setting timeout_seconds must be a whole number; 0 means no limit."
        )
    return settings | {"timeout_seconds": int(timeout)}


def build_warehouse(settings: Settings) -> Warehouse:
    if not settings.get("source", "").startswith("jdbc:"):
        raise ValueError("The setting source must be a JDBC address.")
    options = settings.get("warehouse", {})
    return Warehouse(settings["source"], settings["timeout_seconds"], **options)


def build_export_job(settings: Settings) -> ExportJob:
    job_kwargs = {"source": "", "out_dir": "", "target": ""} | settings
    job_kwargs.pop("warehouse", None)
    receiver_options = dict(job_kwargs.pop("receiver", {}))
    if job_kwargs["source"].startswith("jdbc:"):
        job_kwargs["source"] = build_warehouse(settings)
    if job_kwargs["target"].lower().startswith(("http://", "https://")):
        header_files = receiver_options.pop("header_files", None)
        job_kwargs["target"] = HttpReceiver(job_kwargs["target"], **receiver_options)
        if header_files:
            job_kwargs["target"] = SignedIn(
                job_kwargs["target"], HeaderFiles(header_files)
            )
    return ExportJob(**job_kwargs)


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return (
        re.sub(r"\$\{(\w+)\}", _lookup_env_var, value)
        if isinstance(value, str)
        else value
    )


def _lookup_env_var(match: re.Match) -> str:
    if match[1] not in os.environ:
        raise ValueError(f"The settings need the environment variable {match[1]}.")
    return os.environ[match[1]]
