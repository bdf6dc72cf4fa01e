"""The overview, daily, explorer and calendar reports, built as tables covering all locations."""
