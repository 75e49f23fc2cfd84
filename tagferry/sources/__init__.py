"""Reading exports and publishing results."""
