"""Synthetic training data for the secret tagger, since labelled real credentials are unavailable.

All values are randomly generated; none is a working credential.
"""

import random
import re
import string

from starloom.llm.secret_rules import Span

# In a template, <a8> expands to 8 random characters from alphabet "a", and <a8-12> to 8 to 12.
_ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "d": string.digits,
    "h": "0123456789abcdef",
    "l": string.ascii_lowercase,
    "p": string.ascii_letters + string.digits + "!#$%*",
    "u": string.ascii_uppercase + string.digits,
}

# Credentials that are recognizable by their format alone.
_KNOWN_SECRET_TEMPLATES = (
    "AKIA<u16>",
    "AIza<a35>",
    "ghp_<a36>",
    "glpat-<a20>",
    "sk-<a32-48>",
    "sk_live_<a24>",
    "xoxb-<d11>-<d12>-<a24>",
    "eyJ<a17-33>.eyJ<a20-60>.<a43>",
)

# Values that count as credentials only in context, followed by the contexts that identify them.
_SECRET_VALUE_TEMPLATES = (
    "<a8-40>",
    "<b22-42>==",
    "<h12-40>",
    "<p8-16>",
    "<l4-8><d2-4>",
    *_KNOWN_SECRET_TEMPLATES,
)
_SECRET_KEY_NAMES = (
    "password",
    "passwd",
    "pwd",
    "pass",
    "passphrase",
    "secret",
    "token",
    "key",
    "apikey",
)
_CONTEXT_TEMPLATES = (
    "{name}={}",
    "{name}: {}",
    "{name} = '{}'",
    '{name} = "{}"',
    '"{name}": "{}",',
    "export <l2-8>_{name}={}",
    "--{name} {}",
    "the {name} is {}",
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "<l3-8>://<l4-8>:{}@<l4-9>.<l3>/<l4>",
)

# Hard negatives: technical-looking strings that are not secrets.
_HARD_NEGATIVE_TEMPLATES = (
    "<h8>-<h4>-<h4>-<h4>-<h12>",
    "<d4>-<d2>-<d2>T<d2>:<d2>:<d2>Z",
    "v<d1>.<d1-2>.<d1-2>",
    "<d1-3>.<d1-3>.<d1-3>.<d1-3>",
    "<d6-19>",
    "<l3-8>.<d2>@<l4><d1>.<l5-8>.<l3>",
    "https://<l3-9>.<l3>/<l4-9>/<d3-6>?<l2-5>=<l3-8>",
    "<l3-9>=<l3-8><d1-2>",
    '<l3-9> = "<l4-12>"',
    '"<l3-9>": "<l3-8>_<d1-4>",',
    "<l3-9>: <d1-5>",
    "commit <h7-10>",
    "<l20-34>",
    "<l3-6>Get<l3-8>By<l3-8>(<l1-5>);",
    "{name} = ${<l4-9>}",
    "{name}: ********",
    "the {name} is <l3-9>",
    "{name} <l2-10>",
)


def inject_synthetic_secrets(
    text: str, seed: int, n_examples: int
) -> tuple[str, list[Span]]:
    """Insert secrets and hard negatives between words; return the new text and the secret spans."""
    rng = random.Random(seed)
    positions = sorted(
        text.find(" ", rng.randint(0, len(text))) + 1 for _ in range(n_examples)
    )
    separator = rng.choice("  \n")
    result = ""
    spans = []
    for start, position in zip([0, *positions], positions):
        prefix, secret, suffix = _generate_example(rng)
        result += text[start:position] + separator + prefix
        if secret:
            spans.append(("example", len(result), len(result) + len(secret)))
        result += secret + suffix + separator
    return result + text[positions[-1] :], spans


def _generate_example(rng: random.Random) -> tuple[str, str, str]:
    """Return a random ``(prefix, secret, suffix)``. The secret is empty for a hard negative."""

    def expand_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    def render_random_template(templates: tuple[str, ...]) -> str:
        template = rng.choice(templates).replace(
            "{name}", rng.choice(_SECRET_KEY_NAMES)
        )
        return re.sub(r"<([a-z])(\d+)(?:-(\d+))?>", expand_placeholder, template)

    random_value = rng.random()
    if random_value < 0.5:
        return render_random_template(_HARD_NEGATIVE_TEMPLATES), "", ""
    if random_value < 0.65:
        return (
            "",
            render_random_template(_KNOWN_SECRET_TEMPLATES),
            rng.choice(("", "", ".", ",")),
        )
    prefix, suffix = render_random_template(_CONTEXT_TEMPLATES).split("{}")
    return prefix, render_random_template(_SECRET_VALUE_TEMPLATES), suffix
