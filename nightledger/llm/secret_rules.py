"""Regex rules for secret detection."""

import hashlib
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule based on a Java regex.

    Findings are the leftmost non-overlapping matches of ``pattern`` whose capture ``group`` has at least ``shortest``
    characters. A finding spans the whole match. The pattern must not match the empty string. ``keyword`` is a substring
    of every match, used as a cheap prefilter to skip texts that do not contain it.
    """

    kind: str
    pattern: str
    keyword: str = ""
    group: int = 0
    shortest: int = 1

    @property
    def version(self) -> str:
        """Return a version identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", "AKIA"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Credentials with a publicly documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*",
        "-----BEGIN ",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", ".eyJ"
    ),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/:@]{3,}+@", "://"),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}=*", "Bearer "),
    SecretRule("github_token", r"gh[opsur]_[A-Za-z0-9]{36,}", "_"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}", "k_live_"),
    SecretRule("google_key", r"AIza[\w-]{35}", "AIza"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES
