sqrt(2 / pi()) * list_sum(
    list_transform({{quadrature}}, lambda node: node.w * exp(-0.5 * pow(abs(z_stat) + node.x, 2)))
)
