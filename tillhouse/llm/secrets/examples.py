"""Labelled seed examples for every model: random strings in widely documented formats, with no real credentials."""

import random
from base64 import b64encode
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from uuid import UUID

# Label for values that are not credentials. Subtypes follow a slash, e.g. ``ordinary/uuid``.
NON_SECRET_FAMILY = "ordinary"
EXAMPLES_PER_FAMILY = 200


def generate_seed_examples(seed: int = 0) -> dict[str, list[str]]:
    """Generate synthetic example values, keyed by family."""
    rng = random.Random(seed)
    base62 = ascii_letters + digits

    def random_str(alphabet: str, *lengths: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    def random_words(count: int) -> list[str]:
        """Generate random words, some suffixed with or replaced by a number."""
        templates = ("{word}",) * 8 + ("{word}{number}", "{number}")
        return [
            rng.choice(templates).format(
                word=random_str(ascii_lowercase, *range(2, 11)),
                number=random_str(digits, 1, 2, 2, 4),
            )
            for _ in range(count)
        ]

    def random_identifier(case_fn=str.lower, separators: str = "/._-=+") -> str:
        first, *rest = map(case_fn, random_words(rng.randint(4, 8)))
        return first + "".join(rng.choice(separators or [""]) + word for word in rest)

    generators = {
        "hex": lambda: random_str(digits + "abcdef", 32, 40, 64),
        "upper_hex": lambda: random_str(digits + "ABCDEF", 32, 40, 64),
        "access": lambda: rng.choice(["AKIA", "ASIA"])
        + random_str(ascii_uppercase + "234567", 16),
        "repository_token": lambda: f"gh{rng.choice('pousr')}_{random_str(base62, 36)}",
        "chat_token": lambda: f"xox{rng.choice('bp')}-{random_str(digits, 12, 13)}-{random_str(digits, 12, 13)}-{random_str(base62, 24)}",
        "payment_key": lambda: f"{rng.choice('sr')}k_{rng.choice(['live', 'test'])}_{random_str(base62, 24, 32)}",
        "cloud_key": lambda: "AIza" + random_str(base62 + "_-", 35),
        "web_token": lambda: f"eyJ{random_str(base62, 33)}.eyJ{random_str(base62, 40, 70)}.{random_str(base62 + '_-', 43)}",
        "base64": lambda: b64encode(
            rng.randbytes(rng.choice([24, 30, 32, 64]))
        ).decode(),
        f"{NON_SECRET_FAMILY}/word": lambda: rng.choice(
            [str.lower, str.title, str.upper]
        )(random_str(ascii_lowercase, 20, 24, 30)),
        f"{NON_SECRET_FAMILY}/path": random_identifier,
        f"{NON_SECRET_FAMILY}/title": lambda: random_identifier(str.capitalize),
        f"{NON_SECRET_FAMILY}/constant": lambda: random_identifier(str.upper),
        f"{NON_SECRET_FAMILY}/camel_case": lambda: random_str(ascii_lowercase, 0, 3, 5)
        + random_identifier(str.capitalize, ""),
        f"{NON_SECRET_FAMILY}/number": lambda: rng.choice(["", ".", "-", "/"]).join(
            random_str(digits, 2, 4, 6) for _ in range(6)
        ),
        f"{NON_SECRET_FAMILY}/uuid": lambda: rng.choice([str.lower, str.upper])(
            str(UUID(int=rng.getrandbits(128)))
        ),
        f"{NON_SECRET_FAMILY}/ruler": lambda: rng.choice("=-_.+/")
        * rng.randint(20, 80),
    }
    return {
        family: [generate() for _ in range(EXAMPLES_PER_FAMILY)]
        for family, generate in generators.items()
    }
