TIMESTAMPTZ '2019-03-01 00:00:00+00'
