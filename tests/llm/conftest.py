import pytest

from tillhouse.llm import linking


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Force tiling of small groups and record the number of tile rows each similarity search produces."""
    counts, original_tiles = [], linking._tiles

    def tiles_spy(*args):
        tiles = original_tiles(*args)
        counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(linking, "PART_MEMBERS", 16)
    monkeypatch.setattr(linking, "_tiles", tiles_spy)
    return counts
