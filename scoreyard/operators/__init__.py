"""Generic DataFrame operators, independent of the trip, biopsy, meter and review datasets."""
