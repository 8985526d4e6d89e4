"""Synthetic labelled examples for the secret tagger.

Real credentials cannot be labelled and stored, so random strings in credential formats and non-secret look-alikes
(hard negatives) are inserted into ordinary text instead. None of the generated values are valid credentials.
"""

import random
import string
from collections.abc import Iterator, Sequence

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits

# Publicly documented key formats, as (prefix, alphabet, segment lengths, separator).
_KEY_FORMATS = (
    ("AKIA", string.ascii_uppercase + "234567", (16,), ""),
    ("AIza", _ALPHANUMERIC + "-_", (35,), ""),
    ("ghp_", _ALPHANUMERIC, (36,), ""),
    ("glpat-", _ALPHANUMERIC, (20,), ""),
    ("sk-", _ALPHANUMERIC, (48,), ""),
    ("sk_live_", _ALPHANUMERIC, (24,), ""),
    ("xoxb-", _ALPHANUMERIC, (12, 12, 24), "-"),
    ("eyJ", _ALPHANUMERIC + "-_", (33, 60, 43), "."),
    ("", _ALPHANUMERIC + "+/", (40,), ""),
    ("", _ALPHANUMERIC, (32,), ""),
    ("", _HEX, (32,), ""),
    ("", _HEX.upper(), (40,), ""),
)
_SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "db_pass",
    "secret",
    "client_secret",
    "token",
    "auth_token",
    "api_key",
    "apikey",
    "access_key",
    "private_key",
    "credentials",
    "auth",
)
_NON_SECRET_NAMES = (
    "name",
    "host",
    "user",
    "version",
    "path",
    "id",
    "request_id",
    "commit",
    "checksum",
    "date",
    "mode",
)
_ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{} = '{}'",
    "{} = {}",
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "--{} {}",
    "{} is {}",
)
_SECRET_TEMPLATES = (
    "Authorization: Bearer {}",
    "https://admin:{}@example.com/",
    "postgres://app:{}@db:5432/main",
)
_PLACEHOLDERS = (
    "None",
    "null",
    "true",
    "${VALUE}",
    "<your key here>",
    "os.environ",
    "required",
    "not set",
    "********",
)
_WORDS = (
    "the",
    "a",
    "of",
    "to",
    "and",
    "in",
    "is",
    "for",
    "with",
    "your",
    "use",
    "set",
    "change",
    "never",
    "share",
    "password",
    "token",
    "key",
    "secret",
    "server",
    "account",
    "configuration",
    "authentication",
    "international",
)


def generate_labelled_examples(
    passages: Sequence[str], count: int, seed: int = 1
) -> Iterator[tuple[str, str, str]]:
    """Yield ``count`` examples as ``(before, secret, after)``. The secret is empty for negative examples."""
    generator = _ExampleGenerator(seed)
    for _ in range(count):
        words = (
            generator.choice(passages).split(" ")
            if passages and generator.random() < 0.7
            else generator.filler()
        )
        insert_idx = generator.randint(0, len(words))
        separator = generator.choice("  \n")
        before, secret, after = (
            generator.secret()
            if generator.random() < 0.5
            else (generator.decoy(), "", "")
        )
        left_context = " ".join(words[:insert_idx])
        right_context = " ".join(words[insert_idx:])
        yield (left_context + separator + before).lstrip(), secret, (
            after + separator + right_context
        ).rstrip()


class _ExampleGenerator(random.Random):
    def filler(self) -> list[str]:
        """Generate filler text as either random words or config file lines."""
        if self.random() < 0.5:
            return self.choices(_WORDS, k=self.randint(0, 15))
        return [
            self._setting(_NON_SECRET_NAMES).format(self._look_alike()) + "\n"
            for _ in range(self.randint(0, 4))
        ]

    def secret(self) -> tuple[str, str, str]:
        """Generate ``(before, secret, after)`` for a key (identified by format) or password (only by context)."""
        template = (
            self._setting(_SECRET_NAMES)
            if self.random() < 0.8
            else self.choice(_SECRET_TEMPLATES)
        )
        if self.random() < 0.5:
            prefix, alphabet, lengths, separator = self.choice(_KEY_FORMATS)
            secret = prefix + separator.join(
                self._string(alphabet, length) for length in lengths
            )
            template = self.choice([template, template, "{}", "{}.", '"{}"'])
        elif self.random() < 0.6:
            alphabet = self.choice(
                [_HEX, _HEX.upper(), _ALPHANUMERIC, _ALPHANUMERIC + "!#$%&*"]
            )
            secret = self._string(alphabet, self.randint(8, 48))
        else:
            secret = self.choice([str.lower, str.title])(
                self._string(string.ascii_lowercase, self.randint(5, 10))
            )
            secret += str(self.randint(1, 9999))
        before, after = template.split("{}")
        return before, secret, after

    def decoy(self) -> str:
        """Generate a hard negative: a bare or assigned non-secret value, or a secret setting with a placeholder."""
        if self.random() < 0.25:
            return self._setting(_SECRET_NAMES).format(
                self.choice(_PLACEHOLDERS + _WORDS)
            )
        return self.choice(
            [self._setting(_NON_SECRET_NAMES), "{}", '"{}"', "({})"]
        ).format(self._look_alike())

    def _setting(self, names: Sequence[str]) -> str:
        return self.choice(_ASSIGNMENT_TEMPLATES).format(
            self.choice([str.lower, str.upper, str.title])(self.choice(names)), "{}"
        )

    def _look_alike(self) -> str:
        words = self.choices(_WORDS, k=self.randint(2, 5))
        numbers = [str(self.randint(0, 255)) for _ in range(4)]
        return self.choice(
            [
                "-".join(self._string(_HEX, length) for length in (8, 4, 4, 4, 12)),
                self._string(_HEX, self.randint(6, 12)),
                self._string(string.digits, self.randint(1, 19)),
                words[0]
                + "".join(word.title() for word in words[1:])
                + self.choice(["", "", "2", "64"]),
                self.choice([str.lower, str.upper])(
                    self.choice(["_", "-", "/", ".", ""]).join(words)
                ),
                self.choice(["", "v"])
                + self.choice(".-:").join(numbers[: self.randint(2, 4)]),
                f"{words[0]}.{numbers[0]}@{words[1]}{numbers[1]}.example.org",
                f"https://example.com/{words[0]}/{numbers[0]}?{words[1]}={numbers[1]}",
            ]
        )

    def _string(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))
