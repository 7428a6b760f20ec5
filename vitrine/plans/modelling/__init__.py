"""Models and other tables derived from the loaded objects."""
