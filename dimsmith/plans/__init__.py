"""Jobs: each reads source tables under a folder and returns (and usually stores) a result."""
