list_transform(range(-128, 129), lambda k: {
    'x': exp(pi() / 2 * sinh(k / 32)), 'w': exp(pi() / 2 * sinh(k / 32)) * pi() / 2 * cosh(k / 32) / 32
})
