"""Column helpers (time parsing, coordinates, media, labels, emails); see ``columns``."""
