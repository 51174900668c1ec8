"""Named jobs: each reads the stored tables under a root folder and composes operators."""
