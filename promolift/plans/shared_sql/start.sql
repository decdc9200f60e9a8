TIMESTAMPTZ '2018-12-01 00:00:00+00'
