"""Manually maintained keyword rules, used as a baseline for the model and as a zero-cost substitute client."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, lit, when

from gripewatch.operators.small_tables import collect_small
from gripewatch.schemas import TAG_COLUMNS
from gripewatch.tagging.clients import Client, Request


@dataclass(frozen=True)
class KeywordRules:
    """Rules in priority order. The first rule whose phrase is a case-sensitive substring of the text applies."""

    rules: tuple[Row, ...]

    @classmethod
    def from_table(cls, df: DataFrame) -> "KeywordRules":
        """Load rules from a table with `rule_no`, `phrase` and the tag columns."""
        return cls(
            tuple(
                sorted(
                    collect_small(df, "keyword rules"), key=lambda rule: rule.rule_no
                )
            )
        )

    def root_cause(self, text: Column) -> Column:
        """Return the root cause of the first matching rule, or null if none matches."""
        matches = (
            when(text.contains(rule.phrase), rule.root_cause) for rule in self.rules
        )
        return coalesce(*matches, lit(None).cast("string"))

    def client(self) -> Client:
        """Return a client that responds in the model service's format. Unmatched items get an empty JSON object."""
        phrase_tags = [
            (rule.phrase, json.dumps({field: rule[field] for field in TAG_COLUMNS}))
            for rule in self.rules
        ]

        def respond(request: Request) -> str:
            tags = (
                next((tag for phrase, tag in phrase_tags if phrase in text), "{}")
                for text in request.texts
            )
            return json.dumps(
                {"content": [{"type": "text", "text": f"[{','.join(tags)}]"}]}
            )

        return respond
