"""Regex rules for detecting secrets."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Reports the leftmost non-overlapping matches of `pattern` whose `group` has at least `min_length` characters.
    Character classes and case-insensitive matching are ASCII-only.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """A hash of the rule definition, so that editing a rule triggers a rescan."""
        return hashlib.sha256(
            repr((self.kind, self.pattern, self.min_length, self.group)).encode()
        ).hexdigest()[:16]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end of each full match, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        ]


# Assignments to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Well-known formats for private keys, JWTs, service tokens and passwords embedded in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)

RULES = BASE_RULES + FORMAT_RULES
