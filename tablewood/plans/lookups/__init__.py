"""Build daily weather, sun time and polygon lookup tables from stored downloads and files."""
