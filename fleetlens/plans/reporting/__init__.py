"""The device catalog, link history and fleet report, with each intermediate step available as a standalone job."""
