"""Generic DataFrame operators that are independent of the CRM and tolerate heavy key skew."""
