"""Load and validate YAML configuration, with errors that identify the invalid entry."""

from dataclasses import fields
from os import PathLike
from pathlib import Path
from typing import Any, NoReturn
from urllib.request import urlopen

import yaml

from graphdocs.vocabulary import Vocabulary

_REQUIRED = object()
_TYPE_NAMES = {
    str: "text",
    int: "a whole number",
    bool: "true or false",
    list: "a list",
    dict: "a mapping",
}


class ConfigError(ValueError):
    """Raised when configuration is missing, unreadable or invalid."""


class Section:
    """A YAML mapping and its key path within the config file."""

    def __init__(self, entries: Any, place: str):
        if not isinstance(entries, dict):
            raise ConfigError(f"{place} must be a mapping")
        self.entries = entries
        self.place = place

    @classmethod
    def load(cls, location: str | PathLike | None, config_name: str) -> "Section":
        """Load a YAML file from a path or a ``file``, ``http`` or ``https`` URL."""
        if not location:
            raise ConfigError(f"The location of a YAML {config_name} is required")
        try:
            if str(location).startswith(("file:", "http://", "https://")):
                with urlopen(str(location), timeout=60) as stream:
                    return cls(yaml.safe_load(stream), config_name)
            return cls(yaml.safe_load(Path(location).read_bytes()), config_name)
        except (OSError, yaml.YAMLError) as error:
            raise ConfigError(
                f"Cannot read the {config_name} at {location}: {error}"
            ) from error

    def fail(self, key: str, message: str) -> NoReturn:
        raise ConfigError(f"{self.place}: '{key}' {message}")

    def only(self, *allowed_keys: str) -> "Section":
        """Reject unknown keys so that typos are not silently ignored."""
        for key in self.entries:
            if key not in allowed_keys:
                self.fail(key, f"is unknown; expected one of {', '.join(allowed_keys)}")
        return self

    def get(self, key: str, expected_type: type, default: Any = _REQUIRED) -> Any:
        value = self.entries.get(key)
        if value is None:
            return self.fail(key, "is required") if default is _REQUIRED else default
        if type(value) is not expected_type:
            self.fail(key, f"must be {_TYPE_NAMES[expected_type]}")
        return value

    def number(self, key: str, least: int, default: int | None) -> int | None:
        value = self.get(key, int, default)
        if value is not None and value < least:
            self.fail(key, f"must be at least {least}")
        return value

    def texts(self, key: str) -> tuple[str, ...]:
        values = tuple(value for value in self.get(key, list, []) if value is not None)
        if not all(isinstance(value, str) for value in values):
            self.fail(key, "must be a list of texts")
        return values

    def text_map(self, key: str) -> dict[str, str]:
        section = self.section(key)
        return {str(name): section.get(name, str) for name in section.entries}

    def section(self, key: str) -> "Section":
        return Section(self.get(key, dict, {}), f"{self.place}, {key}")

    def sections(self, key: str) -> list["Section"]:
        items = enumerate(self.get(key, list, []))
        return [Section(item, f"{self.place}, {key}[{index}]") for index, item in items]

    def vocabulary(self) -> Vocabulary:
        """Parse the optional ``vocabulary`` section, which overrides the W3C base URIs."""
        self.section("vocabulary").only(*(field.name for field in fields(Vocabulary)))
        return Vocabulary(**self.text_map("vocabulary"))
