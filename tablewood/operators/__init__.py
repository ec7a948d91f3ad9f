"""Generic DataFrame operators, independent of the passenger, incident and weather datasets."""
