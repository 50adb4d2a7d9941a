"""Load settings from a TOML file. Each section is named after the job parameter it configures."""

from __future__ import annotations

import tomllib
from collections.abc import Callable
from pathlib import Path
from typing import Any

from indexmill.settings import (
    CleanSettings,
    Field,
    FileLayout,
    LinkSettings,
    Rule,
    StarLayout,
    StreamSettings,
)

SECTION_PARSERS: dict[str, Callable[[Any], Any]] = {
    "link_settings": lambda section: LinkSettings(**section),
    "file_layout": lambda section: FileLayout(
        **_parse_nested_records(section, "fields", Field)
    ),
    "cleaning": lambda section: CleanSettings(
        **_parse_nested_records(section, "rules", Rule)
    ),
    "rules": lambda section: [Rule(**rule) for rule in section],
    "star_layout": lambda section: StarLayout(**section),
    "shop_layout": lambda section: StarLayout(**section),
    "streaming": lambda section: StreamSettings(**section),
}


def read_settings(path: Path) -> dict[str, Any]:
    """Parse a TOML file into settings keyed by job parameter name. Omitted options use their defaults."""
    sections = tomllib.loads(path.read_text(encoding="utf-8"))
    if unknown_sections := sorted(sections.keys() - SECTION_PARSERS.keys()):
        raise ValueError(f"{path} has unknown sections: {', '.join(unknown_sections)}")
    return {name: SECTION_PARSERS[name](section) for name, section in sections.items()}


def _parse_nested_records(section: dict, nested_key: str, record_cls: type) -> dict:
    return {
        key: [record_cls(**entry) for entry in value] if key == nested_key else value
        for key, value in section.items()
    }
