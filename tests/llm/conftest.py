import random

import pytest


@pytest.fixture
def pick():
    """A fixed source of random choices for made-up rows."""
    return random.Random(11)


@pytest.fixture
def prose(pick):
    """Makes invented text of n words."""
    words = ["".join(pick.choice("abdeiklmnorstu") for _ in range(pick.randrange(2, 9))) for _ in range(4000)]
    return lambda n: " ".join(pick.choice(words) for _ in range(n))
