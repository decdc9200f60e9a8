{{shapes}}
