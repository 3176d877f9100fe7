"""Checking settings up front, and reporting failures without giving credentials away."""

import functools
import logging
import re
import time
import traceback
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import quote, unquote

log = logging.getLogger("landfall")

MASK = "***"
_URL_PASSWORD_PATTERN = re.compile(r"://[^/:@\s]*:([^/\s]+)@")
_SECRET_PARAMETER_PATTERN = re.compile(
    r"(?i)(?:password|pwd|secret|token)[\w.]*=(\"[^\"]*\"|[^&;\s]+)"
)
_secrets: set[str] = set()


class MissingSetting(ValueError):
    """A job was started without a setting that it needs."""


class JobFailed(RuntimeError):
    """A job ended with an error. The message is free of credentials."""


def require_settings(**settings) -> None:
    """Fail, naming all of them at once, if any setting is absent or blank."""
    missing = [
        name for name, value in settings.items() if not (value and str(value).strip())
    ]
    if missing:
        raise MissingSetting(f"missing settings: {', '.join(missing)}")


def extract_secrets(
    text: str, options: Mapping[str, str] | None = None
) -> tuple[str, ...]:
    """The credentials that a connection string and its options carry, as ``user:password@`` or by name."""
    text = " ".join(
        [text, *(f"{key}={value}" for key, value in (options or {}).items())]
    )
    found = _URL_PASSWORD_PATTERN.findall(text) + _SECRET_PARAMETER_PATTERN.findall(
        text
    )
    return tuple(secret.strip('"') for secret in found)


def register_secrets(*secrets: str) -> None:
    """Have these values hidden in every failure that this process reports from now on."""
    for secret in filter(None, secrets):
        _secrets.update({secret, quote(secret, safe=""), unquote(secret)})


def mask_secrets(text: str) -> str:
    """Hide the known secrets, and anything else that looks like a credential."""
    for secret in sorted(
        _secrets | set(filter(None, extract_secrets(text))), key=len, reverse=True
    ):
        text = text.replace(secret, MASK)
    return text


@contextmanager
def reported(name: str) -> Iterator[None]:
    """Log a failure of the enclosed work and raise it as `JobFailed`.

    Connectors like to quote their connection string, so the original error is not chained.
    """
    try:
        yield
    except (JobFailed, MissingSetting):
        raise
    except Exception as error:
        log.error("%s failed\n%s", name, mask_secrets(traceback.format_exc()))
        summary = mask_secrets(f"{type(error).__name__}: {error}").split("\n\tat ")[0]
        raise JobFailed(f"{name} failed: {summary}") from None


def job(function: Callable) -> Callable:
    """Make a function a job: its duration is logged, and a failure is `reported`."""

    @functools.wraps(function)
    def run(*args, **kwargs):
        started = time.monotonic()
        with reported(function.__name__):
            result = function(*args, **kwargs)
        log.info(
            "%s returned after %.1f s", function.__name__, time.monotonic() - started
        )
        return result

    return run
