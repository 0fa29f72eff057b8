"""Pipeline configuration: load profiles, their tables and XML layouts.

SQL text in the config is trusted input and runs as Spark SQL expressions.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from importlib import resources

from tessera.operators.quality import QualityRule
from tessera.sources.xml import XmlLayout

#: Cleaning steps: tidy names, flag valid e-mails, band salaries, stamp the batch.
CLEANING = ("names", "emails", "bands", "stamp")


@dataclass(frozen=True)
class TransformConfig:
    """The cleaning steps a profile runs, the columns that it derives by SQL, in order,
    and the SQL condition of the rows that it keeps."""

    clean: frozenset[str] = frozenset()
    derive: tuple[tuple[str, str], ...] = ()
    keep: str | None = None


@dataclass(frozen=True)
class PostLoadStep:
    """A named step run after the load, with named arguments."""

    name: str
    parameters: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class Profile:
    """One load: where the files land, how they are read and transformed,
    where they are loaded, whether XML is exported, and what runs after."""

    name: str
    source_path: str
    file_format: str
    target_table: str
    write_mode: str = "overwrite"
    convert_to_xml: bool = False
    xml_layout: XmlLayout | None = None
    transform: TransformConfig = TransformConfig()
    post_load: tuple[PostLoadStep, ...] = ()
    rules: tuple[QualityRule, ...] = ()


@dataclass(frozen=True)
class TableSpec:
    """A target table's key, partition columns and clustering keys."""

    table_name: str
    primary_key: str
    partition_columns: tuple[str, ...] = ()
    clustering_keys: tuple[str, ...] = ()


@dataclass(frozen=True)
class PipelineConfig:
    """All profiles in run order, the table specs and the XML profiles."""

    profiles: tuple[Profile, ...]
    tables: Mapping[str, TableSpec] = field(default_factory=dict)
    xml_profiles: Mapping[str, XmlLayout] = field(default_factory=dict)

    def profile(self, name: str) -> Profile:
        """The profile called ``name``."""
        for p in self.profiles:
            if p.name == name:
                return p
        raise KeyError(name)

    def table_for(self, table_name: str) -> TableSpec | None:
        """The spec of a target table, matched without regard to case."""
        for spec in self.tables.values():
            if spec.table_name.upper() == table_name.upper():
                return spec
        return None


def _transform(load: Mapping) -> TransformConfig:
    clean = frozenset(load.get("clean", ()))
    if unknown := clean.difference(CLEANING):
        raise ValueError(f"unknown cleaning steps {sorted(unknown)}")
    derive = tuple((d["column"], d["sql"]) for d in load.get("derive", ()))
    return TransformConfig(clean, derive, load.get("keep"))


def _rule(name: str, expected: Mapping) -> QualityRule:
    """An expectation on one column: present, matching a pattern or within bounds."""
    column = expected["column"]
    if "matches" in expected:
        return QualityRule(name, column, "regex", pattern=expected["matches"])
    if "between" in expected:
        low, high = expected["between"]
        return QualityRule(name, column, "range", min_value=low, max_value=high)
    if expected.get("present"):
        return QualityRule(name, column, "not_null")
    raise ValueError(f"expectation {name} states nothing")


def _layout(xml: Mapping) -> XmlLayout:
    root, record = xml["elements"]
    namespace, location = xml.get("schema", (None, None))
    return XmlLayout(
        root_element=root,
        record_element=record,
        namespace=namespace,
        schema_location=location,
        field_mappings=dict(xml.get("rename", {})),
        exclude_fields=tuple(xml.get("without", ())),
        attributes=dict(xml.get("attributes", {})),
    )


def _profile(name: str, load: Mapping) -> Profile:
    return Profile(
        name=name,
        source_path=load["from"]["folder"],
        file_format=load["from"]["format"],
        target_table=load["into"]["table"],
        write_mode=load["into"].get("mode", "overwrite"),
        convert_to_xml="xml" in load,
        xml_layout=_layout(load["xml"]) if "xml" in load else None,
        transform=_transform(load),
        post_load=tuple(PostLoadStep(k, dict(v)) for k, v in load.get("afterwards", {}).items()),
        rules=tuple(_rule(k, v) for k, v in load.get("expect", {}).items()),
    )


def parse_config(doc: Mapping) -> PipelineConfig:
    """Build a :class:`PipelineConfig` from a parsed JSON document.

    ``loads`` maps profile names to what they read (``from``), clean, derive,
    keep and expect, the table they fill (``into``) and what runs afterwards.
    ``exports`` names further XML layouts.
    """
    if "loads" not in doc:
        raise ValueError("config has no loads")
    return PipelineConfig(
        profiles=tuple(_profile(name, load) for name, load in doc["loads"].items()),
        tables={
            name: TableSpec(into["table"], into["key"], tuple(into.get("folders", ())),
                            tuple(into.get("sorted", ())))
            for name, load in doc["loads"].items()
            if "key" in (into := load["into"])
        },
        xml_profiles={name: _layout(xml) for name, xml in doc.get("exports", {}).items()},
    )


def load_config(path: str | None = None) -> PipelineConfig:
    """Load a config file, or the packaged default when ``path`` is None."""
    if path is None:
        text = resources.files("tessera.plans").joinpath("default_pipeline.json").read_text()
    else:
        with open(path, encoding="utf-8") as fh:
            text = fh.read()
    return parse_config(json.loads(text))
