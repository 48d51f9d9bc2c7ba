"""Census tables and analyses, implemented as DataFrame transformations.

These conventions apply unless a function documents otherwise:

- A school's enrolment is the sum of its four social-category rows. Other item groups recount the same pupils.
- Null counts are treated as 0, and negative counts are left unchanged. Duplicate enrolment rows are summed.
- A null school code does not identify a school and never matches in a join.
- Names are compared exactly. A "named" location is one whose names are neither null nor empty.
- Rates are computed from summed counts and are not rounded. They compare head counts and do not track individuals.
"""
