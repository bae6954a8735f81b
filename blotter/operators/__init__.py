"""Generic DataFrame operators that are independent of the incident domain and tolerate heavy key skew."""
